-- List-view and detail-view values of every catalogue book.
WITH cards AS (
  SELECT id,
         CASE WHEN (subtitle IS NULL OR subtitle = '') THEN '' ELSE replace(replace(replace(replace(replace(subtitle, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') END AS subtitle_html,
         CASE WHEN (title IS NULL OR title = '') THEN 'Untitled' ELSE replace(replace(replace(replace(replace(title, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') END AS title_html,
         CASE WHEN (authors IS NULL OR authors = '') THEN 'Unknown Author' ELSE replace(replace(replace(replace(replace(authors, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') END AS authors_html,
         CASE WHEN (description IS NULL OR description = '') THEN 'No description available.' ELSE replace(replace(replace(replace(replace(CASE WHEN length(description) > 250 THEN substring(description, 1, 250) || '...' ELSE description END, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') END AS description_html,
         replace(replace(replace(replace(replace(CASE WHEN (categories IS NULL OR categories = '') THEN 'General' ELSE split_part(categories, ',', 1) END, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') AS category_html,
         CASE WHEN (thumbnail IS NULL OR thumbnail = '') THEN 'https://via.placeholder.com/120x180?text=No+Cover' ELSE thumbnail END AS thumbnail
  FROM catalog_books
), details AS (
  SELECT id,
         CASE WHEN (title IS NULL OR title = '') THEN 'Untitled' ELSE replace(replace(replace(replace(replace(title, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') END AS title_html,
         CASE WHEN (subtitle IS NULL OR subtitle = '') THEN '' ELSE replace(replace(replace(replace(replace(subtitle, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') END AS subtitle_html,
         CASE WHEN (authors IS NULL OR authors = '') THEN 'Unknown Author' ELSE replace(replace(replace(replace(replace(authors, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') END AS authors_html,
         CASE WHEN (description IS NULL OR description = '') THEN 'No description available.' ELSE replace(replace(replace(replace(replace(description, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') END AS description_html,
         CASE WHEN (categories IS NULL OR categories = '') THEN 'General' ELSE replace(replace(replace(replace(replace(categories, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;') END AS categories_html,
         CASE WHEN (thumbnail IS NULL OR thumbnail = '') THEN 'https://via.placeholder.com/120x180?text=No+Cover' ELSE thumbnail END AS thumbnail,
         CASE WHEN (isbn_13 IS NULL OR isbn_13 = '') THEN 'N/A' ELSE isbn_13 END AS isbn
  FROM catalog_books
)
