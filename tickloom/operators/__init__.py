"""The strategy's steps as DataFrame transformations. None of them writes output."""
