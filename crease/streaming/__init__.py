"""The ball feed as it arrives: batches are kept as they came, current tables are derived from them."""
