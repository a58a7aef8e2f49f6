-- Items with status '완료' (done) and a closing time, with whole days to close truncated toward zero.
SELECT *, CAST(sign(epoch_us(closed_at) - epoch_us(created_at))
               * (abs(epoch_us(closed_at) - epoch_us(created_at)) // 86400000000) AS BIGINT) AS days
FROM ({items}) WHERE status = '완료' AND closed_at IS NOT NULL
