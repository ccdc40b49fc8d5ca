SELECT * FROM enriched_facts WHERE is_valid_price AND vendor <> 'unknown' AND current_price < 1000
