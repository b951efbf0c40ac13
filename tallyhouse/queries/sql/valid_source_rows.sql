-- The source rows whose payload would pass its contract.
SELECT * FROM source_rows
WHERE CASE resource
    WHEN 'customers' THEN length(email) <= 254 AND regexp_full_match(email,
        '[\w!#$%&''*+/=?^`{|}~-]+(\.[\w!#$%&''*+/=?^`{|}~-]+)*@'
        || '([[:alnum:]]([[:alnum:]-]*[[:alnum:]])?\.)+[[:alnum:]]([[:alnum:]-]*[[:alnum:]])?')
    WHEN 'products' THEN price >= 0
    WHEN 'orders' THEN status IN ('processing', 'shipped', 'delivered', 'cancelled', 'returned')
        AND payment_method IN ('credit_card', 'paypal', 'apple_pay', 'bank_transfer', 'google_pay')
    WHEN 'order_items' THEN quantity >= 0 AND unit_price >= 0
    ELSE true END
