SELECT id, upper(rtrim(verdict, ' ')) = 'MISHANDLED' AS bad
FROM audit_findings
WHERE upper(rtrim(verdict, ' ')) IN ('CORRECT', 'MISHANDLED')
