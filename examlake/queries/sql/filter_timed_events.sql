SELECT * FROM exam_events WHERE event_time IS NOT NULL
