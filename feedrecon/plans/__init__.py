"""Business logic expressed as DataFrame transformations."""
