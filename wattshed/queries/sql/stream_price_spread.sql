-- uses: price_spread
SELECT area_id, ts, ptf, smf, smf_ptf_diff FROM price_spread WHERE smf_ptf_diff IS NOT NULL
