"""Order lines, product ranges and SKU labels."""
