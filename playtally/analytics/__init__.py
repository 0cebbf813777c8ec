"""DataFrame transformations for batch audience, revenue, gameplay and fair play reports."""
