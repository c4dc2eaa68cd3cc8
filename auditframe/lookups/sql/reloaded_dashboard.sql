SELECT DISTINCT * FROM dashboard
