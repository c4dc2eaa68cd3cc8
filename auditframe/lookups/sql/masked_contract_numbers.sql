SELECT component_id,
       CASE WHEN length(contract_no) >= 5
            THEN left(contract_no, 4) || '********' || substring(contract_no, 13) END AS contract_no
FROM dashboard
