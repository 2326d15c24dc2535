"""Market analytics beyond the five data marts: pricing, history, entity resolution and approximate aggregates."""
