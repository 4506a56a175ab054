-- Passing through the topic and the landing folder changes no event.
SELECT * FROM polled_events
