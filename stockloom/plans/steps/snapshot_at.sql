SELECT * FROM points WHERE snapshot_date = (SELECT max(snapshot_date) FROM points)
