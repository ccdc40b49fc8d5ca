SELECT * FROM enriched_facts WHERE is_valid_price AND product_key <> '-1'
