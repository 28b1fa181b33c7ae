SELECT voucher_id, trunc(epoch(recorded_at - issued_at)) / 86400 AS delay_days FROM voucher
