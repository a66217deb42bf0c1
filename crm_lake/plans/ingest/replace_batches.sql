WITH held AS (SELECT batch_id, count(*) AS n_held FROM record_history GROUP BY ALL),
     delivered AS (SELECT batch_id, count(*) AS n_delivered FROM good_records GROUP BY ALL)
SELECT batch_id, coalesce(n_held, 0) AS rows_before, coalesce(n_delivered, n_held) AS rows_after,
       CASE WHEN n_delivered IS NULL THEN 'untouched'
            WHEN n_held IS NULL THEN 'inserted'
            ELSE 'replaced' END AS outcome
FROM held FULL JOIN delivered USING (batch_id)
