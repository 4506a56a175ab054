"""A grammar for scoring abusive clauses, composed from five small weighted finite-state transducers.

The input is a sequence of word classes terminated by ``END``. The first two transducers emit ``MATCH`` for insults and
threats. The others pass symbols through and only adjust the weight: down if every match is negated or reported speech,
up if a person is targeted. A clause with no match has weight 0, and a single plain insult has weight 1.
"""

from functools import reduce

from skyledger.llm.transducers import Arc, Transducer

SYMBOLS = (
    OTHER,
    INSULT,
    SLIGHT,
    HARM,
    INTENT,
    TARGET,
    OBJECT,
    NEGATOR,
    REPORT,
    QUOTE,
    PAUSE,
    END,
    MATCH,
) = range(13)

# Seed lexicon per word class, with one line each for English, German, Spanish and French. SLIGHT words also have
# harmless uses. OBJECT pronouns name the victim of a threat before the verb, which does not occur in English.
SEED_WORDS = {
    INSULT: """
        asshole bastard cretin dumbass idiot idiots imbecile moron morons scum scumbag
        abschaum arschloch depp drecksau dummkopf idioten mistkerl schwachkopf trottel vollidiot
        cabrón cretino estúpida estúpido gilipollas idiota idiotas imbécil imbéciles pendejo
        abruti abrutie connard connasse crétin enfoiré idiote imbécile salaud salope
    """,
    SLIGHT: """
        clown disgusting dumb fool freak garbage jerk loser losers pathetic stupid trash ugly vile worthless
        blöd dumm ekelhaft erbärmlich hässlich müll versager wertlos widerlich
        asqueroso basura escoria feo inútil patético payaso perdedor tonta tonto
        débile dégoûtant minable moche nul ordure pathétique raté stupide
    """,
    HARM: """
        beat choke destroy hurt kill murder punch shoot stab strangle torture
        erschießen erstechen erwürgen foltern töten umbringen vernichten verprügeln
        apuñalar asesinar destruir disparar estrangular golpear matar torturar
        détruire égorger étrangler frapper poignarder tabasser torturer tuer
    """,
    INTENT: """
        going gonna i'd i'll shall should wanna want we'll will would
        sollte werde werden wollen würde
        debería quiero vamos voy
        allons devrais vais veux
    """,
    TARGET: """
        her him them u y'all you you're your yours yourself yourselves
        bist dein deine dir seid
        eres sois tú usted ustedes vosotros
        êtes t'es toi tu
    """,
    OBJECT: "dich euch te vous",
    NEGATOR: """
        ain't aren't don't isn't never no nobody not wasn't weren't won't wouldn't
        kein keine nicht nie niemals niemand
        jamás nadie ningún nunca
        aucun jamais pas
    """,
    REPORT: """
        according alleged called claimed claims quoted reported said says shouted told tweeted wrote yelled
        behauptete nannte rief sagt sagte schrie schrieb
        afirmó dijo escribió gritó llamó según
        crié déclaré dit écrit selon traité
    """,
    QUOTE: '" “ ” „ « »',
    PAUSE: ",",
    END: ". ! ? ;",
}

INSULT_WEIGHT = 1.0
MILD_INSULT_WEIGHT = 0.5
THREAT_WEIGHT = 4.0
NEGATED_WEIGHT = 0.1
REPORTED_WEIGHT = 0.15
TARGETED_WEIGHT = 2.0

# The scope, in words, of an intent, harm or negation word, and the cap on a clause's total insult score.
SCOPE_WORDS = 3
MAX_INSULT_SCORE = 3.0


def clause_grammar() -> Transducer:
    """Compose the five transducers into one."""
    components = (
        (0.0, _insult_transition),
        ((frozenset(), 0, False), _threat_transition),
        ((0, False), _negation_transition),
        ((False, False, False), _reported_speech_transition),
        ((False, False), _target_transition),
    )
    return reduce(
        Transducer.then,
        (Transducer.explore(start, step, len(SYMBOLS)) for start, step in components),
    )


def _insult_transition(total: float, symbol: int) -> Arc:
    """Accumulate insult weights within a clause, up to ``MAX_INSULT_SCORE``."""
    if symbol in (INSULT, SLIGHT):
        return (
            min(
                total + (INSULT_WEIGHT if symbol == INSULT else MILD_INSULT_WEIGHT),
                MAX_INSULT_SCORE,
            ),
            MATCH,
            1.0,
        )
    return (0.0, END, total or 1.0) if symbol == END else (total, symbol, 1.0)


def _threat_transition(state: tuple[frozenset[int], int, bool], symbol: int) -> Arc:
    """Match intent, harm and person words in close succession, such as "will hurt you" or "te voy a matar"."""
    seen, scope, has_threat = state
    if symbol == END:
        return (frozenset(), 0, False), END, THREAT_WEIGHT if has_threat else 1.0
    if (symbol in (TARGET, OBJECT) and HARM in seen) or (
        symbol == HARM and seen >= {INTENT, OBJECT}
    ):
        return (frozenset(), 0, True), MATCH, 1.0
    if symbol in (INTENT, OBJECT) or (symbol == HARM and INTENT in seen):
        return ((seen - {HARM}) | {symbol}, SCOPE_WORDS, has_threat), symbol, 1.0
    return (
        (seen, scope - 1, has_threat) if scope > 1 else (frozenset(), 0, has_threat),
        symbol,
        1.0,
    )


def _negation_transition(state: tuple[int, bool], symbol: int) -> Arc:
    """Track negation scope over the next few words, up to a comma. Threat words do not count towards the limit."""
    scope, is_asserted = state
    if symbol == END:
        return (0, False), END, 1.0 if is_asserted else NEGATED_WEIGHT
    is_asserted |= symbol == MATCH and not scope
    scope = {
        NEGATOR: SCOPE_WORDS,
        PAUSE: 0,
        INTENT: scope,
        OBJECT: scope,
        HARM: scope,
    }.get(symbol, max(scope - 1, 0))
    return (scope, is_asserted), symbol, 1.0


def _reported_speech_transition(state: tuple[bool, bool, bool], symbol: int) -> Arc:
    """Down-weight a clause if every match is quoted or follows a reporting verb, and so is not the author's own."""
    is_reported, is_quoted, has_author_match = state
    if symbol == END:
        return (False, False, False), END, 1.0 if has_author_match else REPORTED_WEIGHT
    has_author_match |= symbol == MATCH and not (is_reported or is_quoted)
    return (
        (
            is_reported or symbol == REPORT,
            is_quoted != (symbol == QUOTE),
            has_author_match,
        ),
        symbol,
        1.0,
    )


def _target_transition(state: tuple[bool, bool], symbol: int) -> Arc:
    """Accept only clauses with a match, and up-weight those that target a person."""
    has_match, has_target = state
    if symbol == END:
        return (False, False), END, has_match * (TARGETED_WEIGHT if has_target else 1.0)
    return (has_match or symbol == MATCH, has_target or symbol == TARGET), symbol, 1.0
