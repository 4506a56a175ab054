SELECT * FROM polled_events
