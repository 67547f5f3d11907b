-- uses: log, changes
WITH RECURSIVE moves AS (
    SELECT dataset, tx, seq, min(id) FILTER (op = 'd') AS old_id, min(id) FILTER (op = 'c') AS new_id,
        row_number() OVER (ORDER BY dataset, tx, seq) AS move_no
    FROM changes WHERE tx IS NOT NULL AND seq IS NOT NULL GROUP BY dataset, tx, seq
    HAVING count(DISTINCT id) FILTER (op = 'd') = 1 AND count(DISTINCT id) FILTER (op = 'c') = 1 AND old_id <> new_id
), successors AS (
    SELECT m.move_no, min(n.move_no) AS next_no, arg_min(n.new_id, n.move_no) AS next_id
    FROM moves m JOIN moves n ON n.dataset = m.dataset AND n.old_id = m.new_id AND n.move_no > m.move_no GROUP BY ALL
), walk(move_no, reached, final_id, hops) AS (
    SELECT move_no, move_no, new_id, 1::BIGINT FROM moves
    UNION ALL
    SELECT w.move_no, next_no, next_id, hops + 1 FROM walk w JOIN successors s ON s.move_no = w.reached
)
SELECT dataset, tx, seq, old_id, new_id, arg_max(final_id, hops) AS final_id, max(hops) AS hops
FROM moves JOIN walk USING (move_no) GROUP BY ALL
