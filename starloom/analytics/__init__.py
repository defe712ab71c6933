"""Analytics beyond the standard reports: rankings, backorder chains, hierarchies, estimates and predictions."""
