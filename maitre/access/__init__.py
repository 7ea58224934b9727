"""Role-based access control: grant expansion, request authorization and enforcement on replay."""
