-- Order lines that are confirmed sales.
FROM ordr_item
WHERE ordr_type_id = 'ordr' AND ordr_item_status_id NOT IN ('CNCL', 'AWAIT', 'APPR')
