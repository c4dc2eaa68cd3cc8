WITH laid_out AS (
    SELECT payment_id, decision_period AS period, registrar AS employee, payout_amount,
           CAST(sum(payout_amount) OVER (PARTITION BY decision_period ORDER BY payment_id)
                - payout_amount AS DECIMAL(28, 2)) AS amount_before
    FROM (SELECT DISTINCT * FROM {{audit/paid_out}})
    WHERE decision_date IS NOT NULL AND payout_amount > 0
), points AS (
    SELECT period, unnest(generate_series(37500, sum(payout_amount)::BIGINT + 1, 100000)) AS point
    FROM laid_out GROUP BY period
)
SELECT laid_out.*, count(*) AS hits,
       CAST(greatest(payout_amount, 100000) AS DECIMAL(18, 2)) AS represented_amount
FROM laid_out JOIN points USING (period)
WHERE point > amount_before AND point <= amount_before + payout_amount
GROUP BY ALL
