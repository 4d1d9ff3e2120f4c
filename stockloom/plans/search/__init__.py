"""Product search and matching by keyword, description similarity or shared barcode."""
