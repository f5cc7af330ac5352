SELECT count(*) AS n_rows FROM np_activities
