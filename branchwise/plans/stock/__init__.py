"""On-hand stock: costing, offer pricing and allocation across locations."""
