"""Generic DataFrame transformations with no domain logic for calls, vehicles or comments."""
