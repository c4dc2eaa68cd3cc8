WITH paid AS (
    SELECT DISTINCT payment_id, upper(rtrim(claim_no, ' ')) AS claim_no, decision_date,
           payout_amount, registrar AS employee,
           upper(rtrim(contract_no, ' ')) AS contract, upper(rtrim(claim_type, ' ')) AS kind
    FROM {{audit/paid_out}}
    WHERE claim_no IS NOT NULL AND decision_date IS NOT NULL AND payout_amount > 0
), marked AS (
    SELECT *, coalesce(decision_date - lag(decision_date) OVER alike > 14, true) AS opens
    FROM paid
    WINDOW alike AS (PARTITION BY claim_no, contract, kind, payout_amount ORDER BY decision_date, payment_id)
), led AS (
    SELECT *, last_value(CASE WHEN opens THEN payment_id END IGNORE NULLS) OVER (
        PARTITION BY claim_no, contract, kind, payout_amount ORDER BY decision_date, payment_id
    ) AS first_payment_id
    FROM marked
)
SELECT payment_id, claim_no, decision_date, payout_amount, employee, first_payment_id,
       row_number() OVER (PARTITION BY first_payment_id ORDER BY decision_date, payment_id) - 1 AS repeat_no,
       count(*) OVER (PARTITION BY first_payment_id) AS series_size
FROM led
QUALIFY repeat_no > 0
