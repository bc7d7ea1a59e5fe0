"""Sales, stock, customer and basket reports over the fact table and its dimensions."""
