SELECT opinion_id, CAST(strftime(medical_opinion_date, '%Y%m') AS INTEGER) AS period
FROM medical_decisions
