-- Stored messages after the change log: last create, edit or delete per message wins.
WITH ch AS (
  SELECT * FROM (SELECT DISTINCT ON (change_id) change_id, conv_id, turn, lower(trim(op)) AS op, content, changed_at
                 FROM chat_changes) WHERE op IN ('create', 'edit', 'delete')
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY conv_id, turn ORDER BY changed_at DESC, change_id DESC) AS rn
                 FROM ch) WHERE rn = 1
), m AS ({distinct_messages})
SELECT coalesce(m.conv_id, last.conv_id) AS conv_id, coalesce(m.turn, last.turn) AS turn, m.type,
       CASE WHEN last.op IS NOT NULL THEN last.content ELSE m.content END AS content,
       coalesce(m.ts, last.changed_at) AS ts, last.op IS NOT NULL AS changed
FROM m FULL JOIN last ON m.conv_id = last.conv_id AND m.turn = last.turn
WHERE last.op IS NULL OR last.op <> 'delete'
