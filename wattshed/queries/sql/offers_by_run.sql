-- uses: good_market_responses, market_items
WITH used AS (
    SELECT response_id FROM good_market_responses
    QUALIFY row_number() OVER (PARTITION BY area_id, run_id, feed ORDER BY fetched_at DESC, response_id DESC) = 1
), offered AS (
    SELECT * FROM market_items SEMI JOIN used USING (response_id)
)
SELECT area_id, run_id, i.fetched_at, i.response_id, ts,
    s.num['totalSalesOffer'] AS total_sales_offer,
    c.num['totalSalesMatchedOffer'] AS total_sales_matched_offer,
    i.num['priceIndependentSales'] AS price_independent_sales,
    b.num['unMatchedBlockSales'] AS unmatched_block_sales,
    b.num['matchedBlockSales'] AS matched_block_sales,
    total_sales_offer - total_sales_matched_offer - unmatched_block_sales AS unmatched_hourly_sales,
    total_sales_matched_offer - price_independent_sales - matched_block_sales
        - f.num['matchedFlexibleSales'] AS matched_hourly_sales,
    f.num['matchedFlexibleSales'] AS matched_flexible_sales
FROM (FROM offered WHERE feed = 'offer_independent') i
JOIN (FROM offered WHERE feed = 'offer_block') b USING (area_id, run_id, ts)
JOIN (FROM offered WHERE feed = 'offer_submitted') s USING (area_id, run_id, ts)
JOIN (FROM offered WHERE feed = 'offer_cleared') c USING (area_id, run_id, ts)
JOIN (FROM offered WHERE feed = 'offer_flexible') f USING (area_id, run_id, ts)
