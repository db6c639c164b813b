"""Operations that turn raw text tables into training data: cleaning, matching, scoring, packing."""
