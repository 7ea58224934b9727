-- Pre-orders paired with cancellations sent up to seven days after them.
SELECT p.cmd_seq AS preorder_seq, c.cmd_seq AS cancel_seq,
    p.reservation_number, p.menu_name, p.quantity
FROM call_log p
JOIN call_log c ON c.reservation_number = p.reservation_number
    AND c.sent_at BETWEEN p.sent_at AND p.sent_at + INTERVAL 7 DAY
WHERE p.op = 'reservation_item_insert' AND c.op = 'reservation_cancel'
    AND p.reservation_number != ''
