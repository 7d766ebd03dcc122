-- uses: latest_items
SELECT area_id, ts, txt['hour'] AS hour, num['total'] AS total, num['naturalGas'] AS natural_gas,
    num['wind'] AS wind, num['lignite'] AS lignite, num['blackCoal'] AS black_coal,
    num['importCoal'] AS import_coal, num['fueloil'] AS fueloil, num['geothermal'] AS geothermal,
    num['dammedHydro'] AS dammed_hydro, num['naphta'] AS naphta, num['biomass'] AS biomass,
    num['river'] AS river, num['sun'] AS sun, num['other'] AS other
FROM latest_items
WHERE feed = 'available_capacity'
