SELECT * FROM summary_history WHERE CAST(period AS VARCHAR) LIKE '____07'
