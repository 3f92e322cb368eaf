"""Fixed values of the news domain: labels, defaults, publisher profiles and limits.

Values that must match the service's behaviour are stated here once, in their
natural order, so that every job uses the same ones.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The closed set of article categories, in the order used for tie-breaking.
CATEGORY_LABELS = (
    "AI", "빅데이터", "블록체인", "사물인터넷", "클라우드", "로봇", "자율주행", "반도체",
    "스타트업", "핀테크", "보안", "메타버스", "양자컴퓨팅", "AR/VR", "기타",
)

# The fallback ("other") category.
OTHER_LABEL = "기타"

# Publication date used when a feed item has none.
DEFAULT_PUBLISHED = "2025-01-01 00:00:00"

# Embedding width of the article table.
EMBEDDING_DIM = 1536

# Column length limits of the article table, in code points.
MAX_TITLE_CHARS = 200
MAX_URL_CHARS = 200
MAX_WRITER_CHARS = 255
MAX_CATEGORY_CHARS = 50

# Model input budget in tokens and the byte-pair vocabulary that defines tokens.
MAX_TOKENS = 5000
TOKEN_VOCABULARY = "cl100k_base"

# Index sync look-back.
SYNC_LOOKBACK_MINUTES = 10

# Date renderings.
SEARCH_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
LANDING_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
DAY_FORMAT = "yyyy-MM-dd"


@dataclass(frozen=True)
class PublisherProfile:
    """How one publisher's feed and pages are turned into messages."""

    source: str
    mode: str  # body extraction mode: "blocks", "structured" or "lines"
    containers: tuple[str, ...]  # CSS selectors, tried in priority order
    noise: tuple[str, ...]  # CSS selectors removed inside the container
    paragraphs: tuple[str, ...]  # CSS selectors of paragraph elements ("blocks"/"structured")
    phrases: tuple[str, ...]  # boilerplate phrases; a paragraph containing one is dropped
    fold_case: bool  # compare phrases against lower-cased text
    min_paragraph_chars: int  # paragraphs must be strictly longer
    min_body_chars: int  # bodies must be at least this long
    date_mode: str  # "strict" or "lenient"
    dedupe_links: bool  # keep only the first entry per link, in feed order
    normalize_space: bool  # collapse white space in each paragraph before the length filter
    step_order: tuple[str, ...] = field(default=("short", "phrases"))


# Block-shaped pages: paragraphs are p/div elements of one container.
TECHDAILY = PublisherProfile(
    source="techdaily",
    mode="blocks",
    containers=("#article-view-content-div",),
    noise=("div.article_ad", ".copyright", "script", "style", ".article-info",
           ".article-meta", ".article-tags", ".article-footer"),
    paragraphs=("p", "div"),
    # Boilerplate phrases of the block-shaped publisher, tested on lower-cased text.
    phrases=("▶", "©", "저작권자", "무단전재", "배포금지", "▼", "관련기사", "기자", "특파원",
             "뉴스", "보도", "제보", "문의", "연락처", "이메일", "사진", "영상"),
    fold_case=True,
    min_paragraph_chars=20,
    min_body_chars=100,
    date_mode="strict",
    dedupe_links=True,
    normalize_space=True,
    step_order=("phrases", "space", "short"),
)

# Structured pages: several possible containers, paragraphs or loose lines.
ECONHERALD = PublisherProfile(
    source="econherald",
    mode="structured",
    containers=(".article-body", ".article-text", "#articletxt", ".article-contents",
                "#newsView", ".news-contents", '[itemprop="articleBody"]'),
    noise=(".promotion_wrap", ".article_ad", ".article_footer", "script", "style",
           ".article-tools", ".article-bottom", ".article-sns", ".copyright", "iframe",
           ".article-relation-news", ".article-info", ".article-meta", ".article-tags"),
    paragraphs=("p", ".paragraph", ".content", '[itemprop="articleBody"] > div'),
    # Boilerplate phrases of the structured publisher.
    phrases=("▶", "©", "저작권자", "무단전재", "배포금지", "▼", "관련기사", "한경닷컴",
             "네이버에서 한국경제 뉴스를", "구독하기", "좋아요", "공유하기", "메일보내기",
             "본문 내용과 URL을 복사합니다", "닫기", "기자", "특파원", "뉴스", "보도", "제보",
             "문의", "연락처", "이메일"),
    fold_case=False,
    min_paragraph_chars=20,
    min_body_chars=100,
    date_mode="lenient",
    dedupe_links=False,
    normalize_space=False,
)

# Line-shaped pages: one container whose text is split at line breaks.
CIRCUITNEWS = PublisherProfile(
    source="circuitnews",
    mode="lines",
    containers=("div.article_body#articleBody",),
    noise=("script", "style", ".ad_newsroom1234", "#newsroom_oview_promotion"),
    paragraphs=(),
    # Boilerplate phrases of the line-shaped publisher.
    phrases=("기자", "제보", "무단전재", "배포금지", "좋아요", "구독", "공유", "메일보내기"),
    fold_case=False,
    min_paragraph_chars=10,
    min_body_chars=50,
    date_mode="lenient",
    dedupe_links=False,
    normalize_space=False,
)

PROFILES = {p.source: p for p in (TECHDAILY, ECONHERALD, CIRCUITNEWS)}

# The line-shaped publisher's boilerplate list doubles as the default list of
# the stand-alone boilerplate filter.
DEFAULT_PHRASES = CIRCUITNEWS.phrases
