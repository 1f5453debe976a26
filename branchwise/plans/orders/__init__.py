"""Open sales orders: the weekly backlog report, its breakdowns and order fulfilment."""
