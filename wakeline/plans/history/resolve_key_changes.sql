-- uses: customer_changes
WITH RECURSIVE moves AS (
    SELECT pos, min(id) FILTER (op = 'd') AS old_id, min(id) FILTER (op = 'c') AS new_id
    FROM customer_changes
    WHERE pos IS NOT NULL
    GROUP BY pos
    HAVING count(DISTINCT id) FILTER (op = 'd') = 1
       AND count(DISTINCT id) FILTER (op = 'c') = 1
       AND old_id <> new_id
),
next_moves AS (
    SELECT move.pos, move.new_id, min(later.pos) AS next_pos
    FROM moves AS move JOIN moves AS later ON later.old_id = move.new_id AND later.pos > move.pos
    GROUP BY ALL
),
successors AS (
    SELECT * FROM next_moves AS move
    WHERE NOT EXISTS (
        FROM customer_changes AS gone
        WHERE op = 'd' AND id = new_id AND gone.pos > move.pos AND gone.pos < next_pos
    )
),
walks AS (
    SELECT pos AS log_pos, old_id, new_id, pos AS reached, 1::BIGINT AS steps FROM moves
    UNION ALL
    SELECT log_pos, old_id, walks.new_id, next_pos, steps + 1
    FROM walks JOIN successors ON pos = reached
)
SELECT log_pos, walks.old_id, walks.new_id, arg_max(moves.new_id, steps) AS final_id,
       max(steps) AS hops
FROM walks JOIN moves ON pos = reached
GROUP BY ALL
