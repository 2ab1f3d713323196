-- with: listed_questions
SELECT
    subject,
    nullif(regexp_extract(lower(difficulty_tag), '^ *(easy|medium|hard) *$', 1), '') AS tag,
    count(*) AS questions,
    sum(attempts)::BIGINT AS counted_attempts,
    sum(mistakes)::BIGINT AS wrong_answers,
    coalesce(wrong_answers / nullif(counted_attempts, 0), 0) AS wrong_answer_rate
FROM listed_questions
GROUP BY subject, tag
