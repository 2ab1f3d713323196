-- with: flag_late_submissions
SELECT DISTINCT session_id, student_id, event_id, event_type, event_time
FROM flag_late_submissions
WHERE is_late_submission_flag
