SELECT
    transaction_id,
    row_number() OVER (ORDER BY transaction_date, transaction_id) AS sequence_no,
    printf('TXN-%06d', sequence_no) AS document_id,
    strftime(transaction_date, '%Y-%m-%d') AS date_text,
    'Q' || quarter(transaction_date) AS quarter_label
FROM (SELECT DISTINCT transaction_id, transaction_date FROM fact_transactions)
