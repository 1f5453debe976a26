SELECT * FROM rma_lines WHERE qty_open > 0
