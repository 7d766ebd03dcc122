SELECT job, unnest(string_split(feeds, ' ')) AS feed, len(string_split(feeds, ' ')) AS n_feeds
FROM (
    VALUES ('hourly_market', 'realtime_generation realtime_consumption marginal_price'),
        ('daily_market', 'balancing offer_independent offer_block offer_submitted offer_cleared offer_flexible '
            || 'generation_plan available_capacity reserve_amount reserve_price'),
        ('latest_forecast', 'price unlicensed_solar licensed_solar wind dam_hydro runofriver_hydro demand')
) AS jobs(job, feeds)
