SELECT * FROM $quote_summary
