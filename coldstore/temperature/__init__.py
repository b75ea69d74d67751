"""Analysis of how well cabinets maintain their target temperature."""
