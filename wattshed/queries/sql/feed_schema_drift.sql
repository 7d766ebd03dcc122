-- uses: market_items
WITH known(feed, fields) AS (
    VALUES ('balancing', 'hour yal0 yal1 yal2 yal_delivered net'),
        ('live_balancing', 'hour yal0 yal1 yal2 yal_delivered net'),
        ('offer_independent', 'hour priceIndependentSales'),
        ('offer_block', 'time matchedBlockSales unMatchedBlockSales'),
        ('offer_submitted', 'hour totalSalesOffer'),
        ('offer_cleared', 'hour matchedBids totalSalesMatchedOffer'),
        ('offer_flexible', 'hour matchedFlexibleBuyingOfferQuantity matchedFlexibleSales'),
        ('generation_plan', 'time total naturalGas wind river sun'),
        ('available_capacity', 'hour total naturalGas wind lignite blackCoal importCoal fueloil geothermal '
            || 'dammedHydro naphta biomass river sun other'),
        ('reserve_amount', 'hour amount'),
        ('reserve_price', 'hour price'),
        ('realtime_generation', 'hour total naturalGas wind river sun'),
        ('realtime_consumption', 'time consumption'),
        ('marginal_price', 'hour systemMarginalPrice'),
        ('curve_page', 'price supply demand')
), daily AS (
    SELECT *, CAST(fetched_at AS DATE) AS fetch_day,
        count(*) OVER (PARTITION BY feed, CAST(fetched_at AS DATE)) AS n_items
    FROM market_items
)
SELECT feed, fetch_day, field_name,
    coalesce(list_contains(string_split('date ' || fields, ' '), field_name), false) AS expected,
    count(num[field_name]) AS n_number, count(txt[field_name]) AS n_text,
    count(*) - count(num[field_name]) - count(txt[field_name]) AS n_other,
    max(n_items) - count(*) AS n_absent, count(DISTINCT area_id) AS n_areas
FROM (SELECT *, unnest(map_keys(num)) AS field_name FROM daily) LEFT JOIN known USING (feed)
GROUP BY ALL
