"""Order shipping speed by variant, vendor and fulfillment source type."""
