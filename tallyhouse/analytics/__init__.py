"""Customer, product, basket, return and trend analyses beyond the standard reports."""
