SELECT DISTINCT ip, allowlisted FROM ev
