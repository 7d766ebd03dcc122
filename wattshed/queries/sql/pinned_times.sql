SELECT * FROM (
    VALUES ('demand', TIME '11:15'), ('unlicensed_solar', TIME '11:13'), ('licensed_solar', TIME '11:13'),
        ('wind', TIME '11:14'), ('runofriver_hydro', TIME '11:50')
) AS pinned(feed, issue_time)
