-- with: session_facts
SELECT * FROM session_facts
