SELECT row_id, transaction_id, user_id, name, credit_card, amount, location, event_time,
    device_id, ip_address, merchant, category
FROM masked_silver
