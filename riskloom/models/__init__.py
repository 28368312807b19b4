"""Models trained on payment history to validate and complement the rules."""
