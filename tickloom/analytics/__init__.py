"""Feed, signal and account reports built on the strategy's operators."""
