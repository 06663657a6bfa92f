SELECT DISTINCT date, month, quarter FROM history
