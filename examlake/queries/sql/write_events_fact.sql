SELECT * FROM exam_events
