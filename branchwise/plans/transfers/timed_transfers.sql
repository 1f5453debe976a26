SELECT *, floor(epoch(received_date - shipping_date) / 3600)::BIGINT AS hours
FROM transfers
WHERE delete_flag <> 'Y' AND received_date >= shipping_date
