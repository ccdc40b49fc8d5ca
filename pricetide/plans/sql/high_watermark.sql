SELECT max(observed_at) AS watermark FROM typed_prices
