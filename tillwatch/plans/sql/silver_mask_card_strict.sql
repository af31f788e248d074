SELECT row_id, transaction_id,
    if(length(credit_card) >= 4, '****-****-****-' || credit_card[-4:], 'INVALID') AS masked_card
FROM card_transactions
