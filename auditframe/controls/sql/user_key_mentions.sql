SELECT *
FROM (SELECT 'payments' AS source_table, payment_registered_by AS spelling FROM payments
      UNION ALL SELECT 'payments', payment_approved_by FROM payments
      UNION ALL SELECT 'dashboard', component_registered_by FROM dashboard
      UNION ALL SELECT 'dashboard', decided_by FROM dashboard
      UNION ALL SELECT 'components', registration_user_code FROM components
      UNION ALL SELECT 'medical_decisions', opinion_user_code FROM medical_decisions)
WHERE spelling IS NOT NULL
