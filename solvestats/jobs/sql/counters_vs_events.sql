-- Profile counters next to event totals per member, with the gaps.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY link
                                 ORDER BY score DESC, name ASC, signup_date ASC NULLS LAST) AS rn
    FROM profile_snapshot
), members AS (SELECT * FROM ranked WHERE rn = 1),
t AS (
    SELECT link,
           count(*) FILTER (WHERE event_type = 'exercise') AS ex,
           count(*) FILTER (WHERE event_type = 'problem') AS pr,
           sum(points) AS pts
    FROM event_snapshot GROUP BY link
)
SELECT m.link,
       m.exercises_completed::BIGINT AS profile_exercises,
       m.problems_solved::BIGINT AS profile_problems,
       m.score::BIGINT AS profile_score,
       coalesce(t.ex, 0)::BIGINT AS event_exercises,
       coalesce(t.pr, 0)::BIGINT AS event_problems,
       coalesce(t.pts, 0)::BIGINT AS event_points,
       (m.exercises_completed - coalesce(t.ex, 0))::BIGINT AS exercise_gap,
       (m.problems_solved - coalesce(t.pr, 0))::BIGINT AS problem_gap,
       (m.score - coalesce(t.pts, 0))::BIGINT AS score_gap
FROM members m LEFT JOIN t ON t.link = m.link
