SELECT DISTINCT quarter, trans_type FROM history
