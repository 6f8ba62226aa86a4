"""Models trained on the star schema, each with an evaluation on held-out orders."""
