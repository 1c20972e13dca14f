FROM (VALUES ('A', 90, 100, 'success'), ('B', 75, 89, 'info'), ('C', 60, 74, 'warning'),
             ('D', 40, 59, 'warning'), ('F', 0, 39, 'error')) AS grades(grade, lowest, highest, severity)
