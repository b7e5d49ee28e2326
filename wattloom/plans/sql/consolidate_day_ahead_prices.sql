-- uses: wide_prices
SELECT * EXCLUDE (feed) FROM wide_prices WHERE feed = 'day_ahead_prices'
