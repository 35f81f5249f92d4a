-- Every landed snapshot row with a load day.
SELECT coin_id, symbol, name, current_price_usd, market_cap_usd, market_cap_rank, total_volume_usd, high_24h_usd, low_24h_usd, price_change_24h, price_change_pct_24h, circulating_supply, total_supply, last_updated, ingested_date, ingested_at FROM market_snapshots WHERE ingested_date IS NOT NULL
